"""Business routines (balances, rewards, stock), each computed for all ids in a single job."""
