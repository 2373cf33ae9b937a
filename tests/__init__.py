"""Tests for the placelink package."""
