-- Distinct (category, sector) pairs, one per set flag. {category_column} and
-- {sector_columns} are the mapping's own header names, read from the file.
SELECT DISTINCT lower(trim(category_list)) AS category_list,
       lower(replace(column_name, '_', ' ')) AS main_sector
FROM (SELECT {category_column} AS category_list, {sector_columns} FROM {prefix}category_mapping)
UNPIVOT (flag FOR column_name IN ({sector_columns}))
WHERE flag IN ('1', '1.0', 'true', 'True')
