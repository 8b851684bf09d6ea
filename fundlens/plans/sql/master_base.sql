-- Round lines with what is known about their company.
SELECT round.*, company.* EXCEPT (src_order, permalink)
FROM {prefix}clean_investments AS round
JOIN {prefix}company_categories AS company ON company.permalink = round.company_permalink
