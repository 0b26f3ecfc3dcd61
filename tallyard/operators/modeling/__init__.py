"""The dimensional model behind the dashboard."""
