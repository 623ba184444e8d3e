"""Refresh and report on a contact-center star schema with Spark."""
