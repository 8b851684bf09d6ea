-- One company per normalised key: the line with the smallest src_order.
-- The key loses outer spaces and slashes and is lower-cased; the country is
-- upper-cased, not trimmed. A struct minimum keeps the first line per key and
-- aggregates partially before the shuffle.
SELECT best.src_order, permalink, best.name, best.homepage_url, best.category_list,
       best.status, best.country_code, best.state_code, best.region, best.city,
       best.founded_at
FROM (
  SELECT lower(btrim(permalink, ' /')) AS permalink,
         min(named_struct(
           'src_order', try_cast(src_order AS BIGINT), 'name', name,
           'homepage_url', homepage_url, 'category_list', category_list, 'status', status,
           'country_code', upper(country_code), 'state_code', state_code, 'region', region,
           'city', city, 'founded_at', founded_at)) AS best
  FROM {prefix}companies
  GROUP BY lower(btrim(permalink, ' /'))
)
