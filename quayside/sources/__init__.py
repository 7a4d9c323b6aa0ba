"""Readers for shipment tables and delivered files, and storage for job outputs."""
