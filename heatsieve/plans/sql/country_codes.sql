SELECT lower(trim(spelling, ' ')) AS folded, min(country_code) AS code
FROM country_spellings
WHERE country_code IS NOT NULL
GROUP BY ALL
