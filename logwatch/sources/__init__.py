"""Readers: tables, lines, CSV, generated rows, message topics, declared tables."""
