-- One row per round line: normalised key, lower-cased round type, and the
-- amount as a double when its text is a plain decimal numeral, else NULL.
SELECT try_cast(src_order AS BIGINT) AS src_order,
       lower(btrim(company_permalink, ' /')) AS company_permalink,
       funding_round_permalink,
       lower(trim(funding_round_type)) AS funding_round_type,
       funding_round_code,
       funded_at,
       CASE WHEN trim(raised_amount_usd) RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'
            THEN try_cast(trim(raised_amount_usd) AS DOUBLE) END AS raised_amount_usd
FROM {prefix}investments
