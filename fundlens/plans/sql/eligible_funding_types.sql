SELECT * FROM {prefix}funding_type_avg WHERE avg_raised_amount_usd_million BETWEEN 5 AND 15
