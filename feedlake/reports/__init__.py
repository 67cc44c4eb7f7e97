"""Reports on feeds, article coverage and summarization costs."""
