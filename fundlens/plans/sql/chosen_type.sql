-- Exactly one row: the eligible type with the highest average, else 'venture'.
SELECT coalesce((
  SELECT funding_round_type FROM {prefix}eligible_funding_types
  WHERE funding_round_type IS NOT NULL
  ORDER BY avg_raised_amount_usd DESC NULLS LAST, funding_round_type ASC
  LIMIT 1), 'venture') AS funding_round_type
