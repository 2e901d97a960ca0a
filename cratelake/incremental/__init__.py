"""Jobs that apply the change feeds to stored tables instead of rebuilding them."""
