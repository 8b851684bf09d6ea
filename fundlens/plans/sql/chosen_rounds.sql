-- Round lines of the chosen type.
SELECT round.* FROM {prefix}master AS round
LEFT SEMI JOIN {prefix}chosen_type AS chosen ON chosen.funding_round_type = round.funding_round_type
