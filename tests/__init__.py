"""Test suite for salesmart."""
