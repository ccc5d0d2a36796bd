"""Tests for the earshot library."""
