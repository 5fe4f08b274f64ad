"""Lazy DataFrame plans for the insurance data model, shared by jobs and reports."""
