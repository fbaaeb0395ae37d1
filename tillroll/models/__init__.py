"""Models trained on order history: reorders, order timing, recommendations and user segments."""
