"""End-to-end catalogue jobs and the named queries built from them."""
