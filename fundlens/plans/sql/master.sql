-- Round lines with their company and its main sector.
SELECT round.*, company.* EXCEPT (src_order, permalink)
FROM {prefix}clean_investments AS round
JOIN {prefix}company_sectors AS company ON company.permalink = round.company_permalink
