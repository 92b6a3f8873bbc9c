-- Lines per real club by the four-digit year that ends the contract text.
SELECT club,
       CAST(NULLIF(regexp_extract(contract_valid_until, '(^|[^0-9])([0-9]{4})$', 2), '') AS INTEGER) AS end_year,
       count(*) AS players
FROM roster_raw
WHERE club IS NOT NULL AND club <> 'Null'
GROUP BY ALL
