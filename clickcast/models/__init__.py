"""Training and scoring: logistic regression and boosted trees."""
