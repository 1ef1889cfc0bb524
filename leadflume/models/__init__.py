"""Models for scoring, forecasting, recommendations, and replacing the funnel's fixed assumptions with estimates."""
