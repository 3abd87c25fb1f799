"""Accounts and buyers."""
