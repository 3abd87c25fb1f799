"""Coupon abuse detection."""
