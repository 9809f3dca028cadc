-- uses: rule_counts
SELECT * EXCLUDE (scope, feed) FROM rule_counts WHERE scope = 'archive' AND feed = 'arrest'
