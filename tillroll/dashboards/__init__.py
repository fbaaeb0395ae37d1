"""Dashboard cards. Each card is a function whose parameter names identify the warehouse tables it reads."""
