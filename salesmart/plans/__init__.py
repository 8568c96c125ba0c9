"""Composed jobs: the clean mart, dashboard reports and dimension stores."""
