"""Readers for the tables and raw text files the jobs consume."""
