-- Sectors belong to companies, so they are looked up once per company, not per
-- round. A company whose category has several sectors comes once for each.
SELECT company.*, ifnull(sector.main_sector, 'others') AS main_sector
FROM {prefix}company_categories AS company
LEFT JOIN {prefix}mapping_long AS sector ON sector.category_list = company.primary_sector
