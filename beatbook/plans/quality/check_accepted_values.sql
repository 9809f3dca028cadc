-- uses: rule_counts
SELECT * EXCLUDE (scope) FROM rule_counts WHERE scope = 'both' AND rule_name = 'not_accepted'
