-- The wide export read back equals the hourly scores row for row.
{{hourly_interest_scores}}
