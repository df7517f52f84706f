-- Market codes in list order, each repeated 50 times.
WITH m AS (SELECT row_number() OVER (ORDER BY market_pos) - 1 AS p, market_pos, country_code FROM market_codes)
SELECT p * 50 + c + 1 AS ordinal, market_pos, country_code FROM m, range(50) t(c)
