"""Analyses beyond the dashboard: cohorts, pacing, the deal book, audiences, journeys and attribution."""
