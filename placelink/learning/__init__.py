"""Fitting models: matchers, their settings, calibration, match weights and categories."""
