"""Reading delivered tables and files, typing them and staging them."""
