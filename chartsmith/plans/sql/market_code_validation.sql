-- Typed market codes with their clean form and status.
WITH m AS (SELECT *, upper(regexp_replace(country_code, '^\s+|\s+$', '', 'g')) AS clean_code FROM market_codes),
v AS (SELECT *, regexp_full_match(clean_code, '[A-Z]{2}') AS ok FROM m),
f AS (SELECT *, min(market_pos) FILTER (WHERE ok) OVER (PARTITION BY clean_code) AS first_pos FROM v)
SELECT market_pos, country_code, clean_code,
       CASE WHEN NOT ok THEN 'invalid' WHEN market_pos > first_pos THEN 'repeat' ELSE 'ok' END AS status,
       clean_code <> country_code AS changed
FROM f
