-- Each company with the first entry of its category list. The list is cut at
-- the first of the separators | , ; that it contains at all.
SELECT *, lower(trim(split_part(category_list, coalesce(get(
         filter(array('|', ',', ';'), mark -> contains(category_list, mark)), 0), '|'), 1))) AS primary_sector
FROM {prefix}clean_companies
