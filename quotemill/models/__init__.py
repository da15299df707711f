"""Models trained on quote data, and the client for LLM-generated commentary."""
