"""The film-catalogue analysis composed from the generic operators."""
