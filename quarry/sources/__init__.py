"""Readers, writers, catalog publishing and JDBC connectors."""
