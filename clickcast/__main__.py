from clickcast.cli import main

main()
