"""Readers and writers for ERP exports, landing files and stored tables."""
