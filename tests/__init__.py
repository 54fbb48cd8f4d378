"""Tests for the modelwarden library."""
