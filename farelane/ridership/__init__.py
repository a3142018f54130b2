"""Fare-free pilot analysis: ridership changes on pilot routes compared with other routes."""
