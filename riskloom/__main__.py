from riskloom.cli import main

main()
