"""Lightweight models for imputing missing labels and forecasting sales."""
