-- missing_audit: reference statement over the cleaned film table.
-- reads: films
SELECT * FROM (VALUES
  ('no_country_before', (SELECT count(*) FROM films WHERE country_before IS NULL)),
  ('no_country_after', (SELECT count(*) FROM films WHERE country IS NULL)),
  ('no_language_before', (SELECT count(*) FROM films WHERE language_before IS NULL)),
  ('no_country_no_language', (SELECT count(*) FROM films WHERE country IS NULL AND language_before IS NULL)),
  ('no_language_after', (SELECT count(*) FROM films WHERE language IS NULL))) t("check", n)
