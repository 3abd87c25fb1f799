"""User journeys through the app."""
