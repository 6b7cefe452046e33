"""Tests for the cardfolio library."""
