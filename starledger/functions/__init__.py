"""Exact column expressions shared by the analyses."""
