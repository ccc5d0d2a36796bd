-- The parsed response that a lookup of each name gets.
SELECT * FROM ${rated_responses} QUALIFY turn = max(turn) OVER (PARTITION BY lookup_name)
