"""Second-order boosted trees on logistic loss (Chen and Guestrin, KDD 2016)."""
