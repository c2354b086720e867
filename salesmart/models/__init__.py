"""Models trained on the silver layer. Predictive ones are evaluated on held-out recent sales."""
