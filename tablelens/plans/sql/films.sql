-- The cleaned film table in DuckDB SQL: join, strip, impute country and language by
-- NULL-voting modes, list features, title fixes, lenient parsing, bands and credit fills.
WITH joined AS (
  SELECT
    regexp_replace(m.imdb_title_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS imdb_title_id,
    regexp_replace(m.title, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
    regexp_replace(m.original_title, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS original_title,
    regexp_replace(m.year, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS year,
    regexp_replace(m.date_published, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS date_published,
    regexp_replace(m.genre, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS genre,
    m.duration,
    regexp_replace(m.country, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country,
    regexp_replace(m.language, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS language,
    regexp_replace(m.director, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS director,
    regexp_replace(m.writer, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS writer,
    regexp_replace(m.production_company, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS production_company,
    regexp_replace(m.actors, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS actors,
    regexp_replace(m.description, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS description,
    m.avg_vote,
    m.votes,
    regexp_replace(m.budget, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS budget,
    regexp_replace(m.usa_gross_income, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS usa_gross_income,
    regexp_replace(m.worlwide_gross_income, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS worlwide_gross_income,
    m.metascore,
    m.reviews_from_users,
    m.reviews_from_critics,
    r.weighted_average_vote,
    r.total_votes,
    r.mean_vote,
    r.median_vote,
    r.votes_10,
    r.votes_9,
    r.votes_8,
    r.votes_7,
    r.votes_6,
    r.votes_5,
    r.votes_4,
    r.votes_3,
    r.votes_2,
    r.votes_1,
    r.males_allages_avg_vote,
    r.females_allages_avg_vote,
    r.top_1000_voters_rating,
    r.us_voters_rating,
    r.non_us_voters_rating,
    r.retrieved_at
  FROM movies m JOIN ratings r ON m.imdb_title_id = r.imdb_title_id
),
country_counts AS (
  SELECT production_company, country, count(*) AS n FROM joined GROUP BY ALL
),
country_mode AS (
  SELECT production_company, country AS mode FROM (
    SELECT *, row_number() OVER (PARTITION BY production_company
      ORDER BY n DESC, coalesce(country, 'nan'), country IS NOT NULL) AS rk
    FROM country_counts) WHERE rk = 1
),
with_country AS (
  SELECT j.* REPLACE (coalesce(j.country, cm.mode) AS country), j.country AS country_before
  FROM joined j LEFT JOIN country_mode cm
    ON j.production_company IS NOT DISTINCT FROM cm.production_company
),
language_counts AS (
  SELECT country, language, count(*) AS n FROM with_country GROUP BY ALL
),
language_mode AS (
  SELECT country, language AS mode FROM (
    SELECT *, row_number() OVER (PARTITION BY country
      ORDER BY n DESC, coalesce(language, 'nan'), language IS NOT NULL) AS rk
    FROM language_counts) WHERE rk = 1
),
with_language AS (
  SELECT w.* REPLACE (coalesce(w.language, lm.mode) AS language), w.language AS language_before
  FROM with_country w LEFT JOIN language_mode lm ON w.country IS NOT DISTINCT FROM lm.country
),
fixed AS (
  SELECT w.* REPLACE (coalesce(f.date_published, w.date_published) AS date_published,
                      coalesce(f.year, w.year) AS year)
  FROM with_language w LEFT JOIN title_fixes f ON w.imdb_title_id = f.imdb_title_id
),
parsed AS (
  SELECT * REPLACE (
      CASE WHEN regexp_full_match(year, '[+-]?[0-9]+([.]0*)?')
           THEN TRY_CAST(regexp_extract(year, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS year,
      CASE WHEN regexp_full_match(date_published, '[0-9]{4}')
             THEN TRY_CAST(date_published || '-01-01' AS DATE)
           WHEN regexp_full_match(date_published, '[0-9]{4}-[0-9]{2}')
             THEN TRY_CAST(date_published || '-01' AS DATE)
           WHEN regexp_full_match(date_published, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(date_published AS DATE) END AS date_published)
  FROM fixed
),
films AS (
  SELECT
    imdb_title_id, title, original_title, year, date_published, genre, duration, country,
    language, coalesce(director, 'Non available') AS director,
    coalesce(writer, director, 'Non available') AS writer, production_company, actors,
    description, avg_vote, votes, budget, usa_gross_income, worlwide_gross_income, metascore,
    reviews_from_users, reviews_from_critics,
    weighted_average_vote, total_votes, mean_vote, median_vote, votes_10, votes_9, votes_8, votes_7, votes_6, votes_5, votes_4, votes_3, votes_2, votes_1, males_allages_avg_vote, females_allages_avg_vote, top_1000_voters_rating, us_voters_rating, non_us_voters_rating, retrieved_at,
    (coalesce(length(country) - length(replace(country, ',', '')), 0) + 1) AS n_country, split_part(country, ',', 1) AS first_country,
    (coalesce(length(language) - length(replace(language, ',', '')), 0) + 1) AS n_language, split_part(language, ',', 1) AS first_language,
    (coalesce(length(genre) - length(replace(genre, ',', '')), 0) + 1) AS n_genre, split_part(genre, ',', 1) AS first_genre,
    year - ((year % 10) + 10) % 10 AS decade,
    CAST(round_even(avg_vote, 0) AS BIGINT) AS round_vote,
    CAST(month(date_published) AS BIGINT) AS month,
    duration - ((duration % 10) + 10) % 10 AS duration_rounded,
    country_before, language_before
  FROM parsed
)
