"""Tests for the tabflow package."""
