"""Readers for the input tables and the recorded paged feed."""

from gaugeflow.sources.pages import decode_pages, page_fetch_report, page_plan, page_responses
from gaugeflow.sources.tables import read_input

__all__ = ["decode_pages", "page_fetch_report", "page_plan", "page_responses", "read_input"]
