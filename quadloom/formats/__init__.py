"""Minimal TIFF, PNG and JPEG format support for processing individual blocks or strips in tasks."""
