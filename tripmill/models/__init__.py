"""Models trained on trip data. A fitted model is a set of tables, and scoring joins against them."""
