"""Buyer-reported purchases and their reconciliation against the exchange's own measurements."""
