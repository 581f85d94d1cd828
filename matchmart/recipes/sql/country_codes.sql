SELECT row_number() OVER (ORDER BY country) AS country_id, country
FROM (SELECT DISTINCT trim(country, ' ') AS country FROM players)
WHERE country <> ''
