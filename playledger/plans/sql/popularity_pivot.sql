SELECT * FROM first_scores
