from tracklake.cli import main

main()
