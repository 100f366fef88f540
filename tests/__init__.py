"""Tests for rosterlake."""
