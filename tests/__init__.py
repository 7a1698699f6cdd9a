"""Tests for the library. All phone numbers, ids and names are synthetic."""
