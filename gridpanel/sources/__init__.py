"""Readers for loaded tables, raw report files and ZIP archives."""
