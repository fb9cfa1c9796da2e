-- Catalog display names that are missing or not NFC, trimmed and single-spaced.
WITH c AS (
  SELECT name, display_name,
         regexp_replace(regexp_replace(nfc_normalize(display_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS canonical
  FROM locations
)
SELECT name, display_name, canonical,
       CASE WHEN display_name IS NULL THEN 'missing'
            WHEN nfc_normalize(display_name) <> display_name THEN 'not_nfc'
            WHEN regexp_matches(display_name, '^\s|\s$') THEN 'outer_space'
            ELSE 'inner_space' END AS issue
FROM c
WHERE display_name IS NULL OR canonical <> display_name
