"""Operators for preparing large text corpora: de-duplication, filtering, scanning, sharding and encoding."""
