"""Models for late returns, churn, demand, customer preferences and film categories.

Features are DataFrame aggregates. Only parameters of bounded size are fitted or collected.
"""
